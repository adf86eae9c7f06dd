"""DataFrame-to-DataFrame building blocks of loads and audits."""
