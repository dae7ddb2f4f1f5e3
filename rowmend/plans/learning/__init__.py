"""Statistical jobs for salary imputation, salary error detection, and record linkage for missing ids."""
