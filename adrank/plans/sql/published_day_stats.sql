SELECT *, row_number() OVER (ORDER BY date DESC)::INT AS recency FROM day_figures
