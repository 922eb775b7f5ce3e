SELECT * FROM labelled_log WHERE click_time::DATE IN (DATE '2017-11-07', DATE '2017-11-08')
