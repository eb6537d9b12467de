"""Skill analytics: rankings, trends, estimates and the co-occurrence graph."""
