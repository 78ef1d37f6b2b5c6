"""Graph analytics: identity resolution, provider handoffs and contact tracing."""
