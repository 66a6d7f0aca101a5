-- The loaded chart of ledger accounts detail table.
SELECT * FROM ds_chart
