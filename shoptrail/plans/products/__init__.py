"""Product analytics: popularity, regional breakdowns and product affinity."""
