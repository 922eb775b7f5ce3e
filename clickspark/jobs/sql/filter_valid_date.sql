SELECT * FROM labelled_log WHERE click_time::DATE = DATE '2017-11-09'
