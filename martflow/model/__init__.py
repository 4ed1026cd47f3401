"""Domain model shared by all jobs: pages, films, offers and award wins."""
