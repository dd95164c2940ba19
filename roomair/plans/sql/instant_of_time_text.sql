-- An expression: the instant that the text in time_ names. Without an offset it is London time.
CASE
    WHEN NOT regexp_full_match(
        time_, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?'
    ) THEN NULL
    WHEN regexp_matches(time_, '(Z|[+-]\d\d:\d\d)$') THEN try_cast(time_ AS TIMESTAMPTZ)
    ELSE timezone('Europe/London', try_cast(time_ AS TIMESTAMP))
END
