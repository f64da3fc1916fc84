SELECT text,
    max(flag) FILTER (tag = 'demP') AS demp_pred, max(flag) FILTER (tag = 'demN') AS demn_pred,
    max(flag) FILTER (tag = 'gopP') AS gopp_pred, max(flag) FILTER (tag = 'gopN') AS gopn_pred,
    max(flag) FILTER (tag = 'djtP') AS djtp_pred, max(flag) FILTER (tag = 'djtN') AS djtn_pred
FROM text_margins
GROUP BY text
