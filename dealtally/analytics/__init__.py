"""Additional reports on the cleaned feeds: bookings, pacing, open deals, customers and history."""
