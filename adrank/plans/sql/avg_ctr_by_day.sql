SELECT date, avg_ctr FROM day_figures WHERE avg_ctr IS NOT NULL
