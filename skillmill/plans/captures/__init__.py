"""Captured job-site responses: links, vacancies, collection runs and their audits."""
