"""Request-driven plans: validate analysis requests and run their reports."""
