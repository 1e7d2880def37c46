"""The retail star schema: feed specs, dimension and fact loads, audits and reports,
built from the generic operators."""
