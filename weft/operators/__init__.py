"""Reusable DataFrame operators: relational, integrity, graph, preparation, models, generators."""
