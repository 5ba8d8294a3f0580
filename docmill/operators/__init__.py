"""DataFrame-in, DataFrame-out steps of the extraction and generation flows."""
