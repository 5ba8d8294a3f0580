"""Writers: text corpora, JSON Lines, published splits and append-only logs."""
