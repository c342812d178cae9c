"""Native column expressions, all evaluated in the JVM."""
