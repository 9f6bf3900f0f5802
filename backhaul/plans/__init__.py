"""Pipeline jobs. Each composes operators, controls the write order, and is safe to rerun after an interruption."""
