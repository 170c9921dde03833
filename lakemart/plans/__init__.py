"""The warehouse models: staging views, dimensions, facts and order history."""
