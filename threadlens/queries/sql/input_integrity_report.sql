SELECT 'comment_id_repeats' AS check_name, count(id) - count(DISTINCT id) AS n_bad,
    count(*) AS n_rows
FROM forum_comments
UNION ALL
SELECT 'submission_id_repeats', count(id) - count(DISTINCT id), count(*) FROM submissions
UNION ALL
SELECT 'label_id_repeats', count(input_id) - count(DISTINCT input_id), count(*) FROM hand_labels
UNION ALL
SELECT 'comment_without_submission',
    count(*) FILTER (NOT EXISTS (FROM submissions AS s WHERE s.id = c.link_id[4:13])), count(*)
FROM forum_comments AS c
UNION ALL
SELECT 'submission_without_comment',
    count(*) FILTER (NOT EXISTS (FROM forum_comments AS c WHERE s.id = c.link_id[4:13])), count(*)
FROM submissions AS s
UNION ALL
SELECT 'label_without_comment',
    count(*) FILTER (NOT EXISTS (FROM forum_comments WHERE id = input_id)), count(*)
FROM hand_labels
UNION ALL
SELECT 'label_lost_to_filter',
    count(*) FILTER (
        EXISTS (FROM forum_comments WHERE id = input_id)
        AND NOT EXISTS (FROM prepared_comments WHERE id = input_id)
    ), count(*)
FROM hand_labels
