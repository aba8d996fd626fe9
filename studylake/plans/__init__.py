"""Business logic that transforms the platform's records into results, independent of where tables are stored."""
