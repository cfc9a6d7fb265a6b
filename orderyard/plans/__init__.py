"""The jobs, one module per subject: orders, customers, transactions,
employees, stocks, tweets, text and versioned cells."""
