"""DataFrame transformations. None of them assumes that a key or group has few rows."""
