"""Identity resolution for renamed logins, misspelled names and employees who share a display name."""
