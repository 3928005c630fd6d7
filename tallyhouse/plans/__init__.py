"""Jobs that clean source files and build, load and update the warehouse."""
