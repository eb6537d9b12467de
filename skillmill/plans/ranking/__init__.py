"""The end-to-end ranking job and its table maintenance."""
