-- Each distinct snapshot row once.
SELECT DISTINCT * FROM account_snapshots
