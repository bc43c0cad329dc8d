"""DataFrame -> DataFrame building blocks: windows, prefix sums, joins, offsets,
click, text and record operators."""
