"""Jobs: complete units of work that read inputs, run operators and write."""
