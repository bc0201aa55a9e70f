SELECT *, credit / nullif(sum(credit) OVER (PARTITION BY researcher), 0) AS credit_share
FROM (SELECT researcher, sample_id, count(*) AS n_listings, sum(n_valid)::BIGINT AS credit
      FROM $listings JOIN $sample_counts USING (sample_id)
      GROUP BY ALL)
