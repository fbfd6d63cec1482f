"""Price and lot size imputation statistics, and comparisons of imputation strategies."""
