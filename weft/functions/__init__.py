"""Column helpers shared by the operators: text normalisation, seeded uniforms, exact money."""
