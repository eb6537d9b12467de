"""Skillmill: analyze employer demand for skills by industry.

Spark jobs that load a company registry and captured job-site responses into tables, match
employers to registered companies and rank the skills in their vacancies.
"""

__version__ = "0.1.0"
