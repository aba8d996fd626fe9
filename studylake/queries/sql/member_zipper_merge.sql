SELECT * FROM {member_zipper_rebuild}
