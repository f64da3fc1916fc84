SELECT l.tag, label, margin, probability, flag
FROM label_tags AS l
JOIN text_margins AS m ON l.body = m.text AND l.tag = m.tag
