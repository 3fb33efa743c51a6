"""Jobs that train, evaluate and persist the residual models."""
