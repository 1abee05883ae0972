"""Jobs that apply operators to stored tables. Each job is safe to rerun."""
