"""Record linkage: match encounters to claims and resolve provider names to providers."""
