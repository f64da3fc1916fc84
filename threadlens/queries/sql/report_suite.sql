WITH measures AS (
    SELECT 'top_' || min_comments || '-' || tag AS report, average AS total FROM top_threads
    UNION ALL
    SELECT 'map_data_' || tag, sentiment FROM state_sentiment
    UNION ALL
    SELECT format('map_data_diff_{0}P-{0}N', subject), sentiment FROM state_sentiment_gap
    UNION ALL
    SELECT 'sentiment-time-' || subject, sentiment_p + sentiment_n FROM daily_sentiment
    UNION ALL
    SELECT format('scatter_com_{1}_{0}P-{0}N', subject, unnest([1, 100])), avg_pos + avg_neg
    FROM sentiment_by_comment_score
    UNION ALL
    SELECT format('scatter_sub_{0}P-{0}N', subject), avg_pos + avg_neg
    FROM sentiment_by_submission_score
    UNION ALL
    SELECT 'overall_scatter', avg_pos + avg_neg FROM combined_sentiment_by_submission_score
), names AS (
    SELECT DISTINCT format(unnest([
        'top_1-{1}', 'top_10-{1}', 'map_data_{1}', 'map_data_diff_{0}P-{0}N', 'sentiment-time-{0}',
        'scatter_com_1_{0}P-{0}N', 'scatter_com_100_{0}P-{0}N', 'scatter_sub_{0}P-{0}N',
        'overall_scatter'
    ]), subject, tag) AS report
    FROM tags
)
SELECT report, count(total) AS n_rows, coalesce(sum(total), 0) AS total
FROM names LEFT JOIN measures USING (report)
GROUP BY report
