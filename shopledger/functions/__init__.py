"""Column-level building blocks: cleaning rules, ratios, business ordering, labels."""
