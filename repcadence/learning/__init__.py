"""Leading indicators and predictive models that relate rep behaviour to future results."""
