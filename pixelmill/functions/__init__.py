"""Column expressions over images, feature maps and class scores."""
