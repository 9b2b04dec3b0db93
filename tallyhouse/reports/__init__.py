"""Reports on spending, plans, accounts, receivables, tracked time and sensors."""
