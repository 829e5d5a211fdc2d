"""Test utilities: a pure-Python reference crawler, synthetic tables and result comparison."""
