"""Column expressions: wall-clock hour buckets, strict time parsing, calendar flags, keyword matching, flooring and rates."""
