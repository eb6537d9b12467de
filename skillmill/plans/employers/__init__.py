"""Employer entity resolution: match employer names in vacancies to registered companies."""
