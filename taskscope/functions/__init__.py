"""Column functions: instants as epoch milliseconds, declared types, JSON
payload checks and release coordinates."""
