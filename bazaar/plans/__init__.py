"""The marketplace warehouse jobs: bronze, silver, gold, reports, privacy and monitoring."""
