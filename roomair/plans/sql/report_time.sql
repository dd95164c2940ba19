-- An expression: the instant at which open placements end.
TIMESTAMPTZ '2021-10-31 02:00:00Z'
