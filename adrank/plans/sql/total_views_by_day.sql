SELECT date, total_views FROM day_figures WHERE total_views IS NOT NULL
