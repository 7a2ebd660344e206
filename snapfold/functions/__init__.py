"""Column expressions: file names and times, exact casts, strict payload decoding."""
