SELECT * FROM current_transactions WHERE deleted IS NOT TRUE
