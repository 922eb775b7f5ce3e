"""Entry point for `python -m clickspark` and `spark-submit`."""

from clickspark.cli import main

if __name__ == "__main__":
    main()
