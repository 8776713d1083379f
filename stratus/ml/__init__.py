"""Next-day temperature models with Spark ML: matrix, splits, imputation, fits, reports."""
