SELECT *, row_number() OVER (
    PARTITION BY advertiser_id ORDER BY round(score, 9) DESC, product_id)::INT AS list_rank
FROM (SELECT advertiser_id, product_id, count(*) AS views,
             sum(pow(0.5, (DATE '2024-05-21' - date) / 7)) AS score
      FROM used WHERE log = 'product_views' AND date < DATE '2024-05-22' GROUP BY ALL)
QUALIFY list_rank <= 20
