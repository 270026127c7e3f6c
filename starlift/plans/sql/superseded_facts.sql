WITH $superseded
SELECT * FROM superseded
