SELECT subject, depth, count(*) AS n_comments, avg(pos) AS avg_pos, avg(neg) AS avg_neg
FROM latest_comments JOIN reply_depth USING (id) JOIN text_subjects ON body = text
WHERE complete AND is_scored
GROUP BY ALL
