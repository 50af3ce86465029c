"""DataFrame-in, DataFrame-out operators that chain with ``DataFrame.transform``."""
