"""DataFrame-to-DataFrame operators: preparation, ordered (prefix-sum)
metrics, binning, encoding, splitting, profiling, edits, GLMs and boosting."""
