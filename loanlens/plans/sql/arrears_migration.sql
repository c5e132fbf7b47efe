-- Moves between the arrears statuses of consecutive months, with their share of all moves from a status.
WITH months AS (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance),
moves AS (
    SELECT a.STATUS AS from_status, b.STATUS AS to_status, count(*) AS n_moves
    FROM months a JOIN months b ON b.SK_ID_BUREAU = a.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
    GROUP BY ALL
)
SELECT from_status, to_status, n_moves, n_moves / sum(n_moves) OVER (PARTITION BY from_status) AS share FROM moves
