"""Models fitted on the catalog and lists to estimate missing values and produce rankings."""
