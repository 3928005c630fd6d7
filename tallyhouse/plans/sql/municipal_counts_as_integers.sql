SELECT line_id,
    try_cast(round(COLUMNS('^(inscrits|votants|enveloppes|nuls|exprimes|procurations)$')) AS INT)
        AS "\1"
FROM municipal_lines
