-- The bronze material table as stored.
SELECT * FROM z_material
