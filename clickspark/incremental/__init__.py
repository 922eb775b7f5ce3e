"""Tables updated incrementally from corrections and new dates, without a full recompute."""
