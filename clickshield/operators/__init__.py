"""DataFrame-to-DataFrame building blocks of the click-fraud workflow."""
