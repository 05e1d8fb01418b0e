"""Column-level helpers: parsing of raw text, code normalisation, quantiles and seeded hashes."""
